"""Replace personal data and secrets by keyed surrogates, in Spark SQL functions alone.

An entity always gets the same surrogate under a key, whatever its spacing or letter
case, so that references to it still agree across documents. Surrogates keep type, length,
punctuation and letter case; names also keep their gender and script. Different entities keep
different surrogates: all entities of the corpus are checked for collisions first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ticksmith.llm.shared_store import saved

_START, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
#: Small words within surnames.
PARTICLES = "(?:von|van|vom|zu|zur|de|der|den|del|della|di|da|dos|du|la|las|le|los|ten|ter|y|bin|ibn|al|el)"
#: Entity types by pattern, the first that matches counts.
PATTERNS = {
    "email": r"[\p{L}\p{N}_%+-]{1,64}+(?:\.[\p{L}\p{N}_%+-]{1,64}+){0,8}+"
             r"@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "ipv6": r"(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)"
            r"(?:(?:\.[0-9]{1,3}){3})?(?![\p{L}\p{N}:])",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}" + _END,
    "secret": r"(?:(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[0-9A-Za-z]{32,}"
              r"|(?:sk|pk|ghp|AKIA)[-_]?[0-9A-Za-z_-]{16,})" + _END,
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?" + _END,
    "card": r"[0-9](?:[ -]?[0-9]){12,18}" + _END,
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END,
    "phone": r"(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,4}\)|[0-9]{2,4})[ .-][0-9]{2,4}[ .-][0-9]{3,4}(?:[ .-]?[0-9]{2,4})?"
             r"|(?:\+|00(?=[1-9][0-9]{0,2}[ .-]))[1-9](?:[ .()/-]{0,2}[0-9]){6,14}"
             r"|0[1-9](?:[ .-]?[0-9]{2}){4}|0[1-9][0-9]{1,3}(?:[ .-][0-9]{2}){3,4}|0[1-9][0-9]{1,3}[ /-][0-9]{5,8}"
             r"|[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}|[89][0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2})" + _END,
    "name": r"(?:Mr|Mrs|Ms|Miss|Sir|Madam|Dr|Prof|Professor|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra?|Don|Doña"
            r"|Господин|Госпожа|Κύριος|Κυρία)\.? (?:" + PARTICLES + r" )*+\p{Lu}[\p{L}'-]+"
            r"(?: (?:" + PARTICLES + r" )*+\p{Lu}[\p{L}'-]+)*+",
}
ENTITY = _START + "(?:" + "|".join(PATTERNS.values()) + ")"
FEMALE = r"^(?:Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία)"
TITLE = r"^[\p{L}]+\.? "
#: A capitalised word, without a following 's.
CAPITALISED = _START + r"\p{Lu}[\p{L}-]*+(?:'\p{Lu}[\p{L}-]*+)*+"
#: Given names that surrogates use, by script and gender; once taken, a built part is added.
GIVEN_NAMES = {
    ("Latin", "female"): ["Alma", "Clara", "Eva", "Ida", "Laura", "Maria", "Nora", "Sara"],
    ("Latin", "male"): ["Adam", "Daniel", "Emil", "Hugo", "Leo", "Martin", "Oscar", "Simon"],
    ("Cyrillic", "female"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("Cyrillic", "male"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
    ("Greek", "female"): ["Άννα", "Ελένη", "Ειρήνη", "Ζωή", "Ιωάννα", "Μαρία", "Σοφία", "Χαρά"],
    ("Greek", "male"): ["Άρης", "Γιάννης", "Ηλίας", "Κώστας", "Μάριος", "Νίκος", "Πέτρος", "Τάσος"],
}
#: Consonants and vowels from which surnames are built.
SYLLABLES = {"Latin": ("bdfgklmnprstvz", "aeiou"), "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
             "Greek": ("βγδζκλμνπρστφχ", "αεηιο")}


def _type_of(entity: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike("^(?:" + pattern + ")$"), name).otherwise(kind)
    return kind


def _identity(entity: Column, kind: Column) -> Column:
    """What makes two mentions the same entity: surnames, bare digits or lower case."""
    surname = F.regexp_extract(entity, r"([\p{L}'-]+)$", 1)
    bare = F.regexp_replace(entity, r"[^0-9A-Za-z]", "")
    return F.lower(F.when(kind == "name", surname).when(
        kind.isin("card", "iban", "national_id", "phone"), bare).otherwise(entity))


def _given(entity: Column, word: Column) -> Column:
    """A given name as an entity of its own, told apart by gender."""
    return F.struct(F.lit("given").alias("kind"), F.concat(F.lower(word), F.when(
        entity.rlike(FEMALE), "|female").otherwise("|male")).alias("identity"), _script(entity).alias("script"))


def _name_words(entity: Column) -> Column:
    return F.split(F.regexp_replace(entity, TITLE, ""), " ")


def _byte(stream: Column, place: Column) -> Column:
    """The byte of a hexadecimal stream at a place, over and over from its start."""
    at = F.pmod(place, F.lit(64)) * 2 + 1
    return F.conv(F.substr(stream, at.cast("int"), F.lit(2)), 16, 10).cast("int")


def _pick(letters: str, value: Column) -> Column:
    return F.substr(F.lit(letters), (F.pmod(value, F.lit(len(letters))) + 1).cast("int"), F.lit(1))


def _characters(text: Column) -> Column:
    return F.split(text, "(?!^)(?!$)")


def _let(value: Column, use) -> Column:
    """Evaluate a column once for all of its uses within one expression."""
    return F.transform(F.array(value), use)[0]


def _core(key: str, kind: Column, identity: Column, script: Column, attempt: Column) -> Column:
    """The surrogate of an identity, before it takes on a mention's punctuation and case."""
    seed = F.concat_ws("|", F.lit(key), kind, attempt.cast("string"), identity)
    return _let(F.sha2(seed.cast("binary"), 512), lambda stream: F.when(
        kind == "name", _surname(script, stream)).when(
        kind == "given", _given_name(identity, script, stream, attempt)).when(kind == "ip", F.concat_ws(
            ".", *(F.pmod(_byte(stream, F.lit(k)), F.lit(254)) + 1 for k in range(4)))).when(
        kind == "ipv6", F.concat_ws(":", *(F.substring(stream, 4 * k + 1, 4) for k in range(8)))).otherwise(
        _longer(kind, stream, attempt, _characters_mapped(kind, identity, stream))))


def _longer(kind: Column, stream: Column, attempt: Column, mapped: Column) -> Column:
    """From the third attempt on, one more character each, so that short formats never run out of surrogates."""
    more = F.left(F.translate(stream, "0123456789", "ghijklmnop"), F.greatest(attempt - 2, F.lit(0)))
    digits = F.left(F.translate(stream, "abcdef", "012345"), F.greatest(attempt - 2, F.lit(0)))
    return F.when(kind == "email", F.concat(more, mapped)).otherwise(F.concat(mapped, digits))


def _surname(script: Column, stream: Column) -> Column:
    name = F.lit("")
    for alphabet, (consonants, vowels) in SYLLABLES.items():
        built = F.concat(*(part for k in range(0, 10, 2) for part in (
            _pick(consonants, _byte(stream, F.lit(k))), _pick(vowels, _byte(stream, F.lit(k + 1))))))
        name = F.when(script == alphabet, built).otherwise(name)
    return name


def _given_name(identity: Column, script: Column, stream: Column, attempt: Column) -> Column:
    name = F.lit("")
    for (alphabet, gender), names in GIVEN_NAMES.items():
        listed = F.element_at(F.array(*(F.lit(name.lower()) for name in names)),
                              F.pmod(_byte(stream, F.lit(20)), F.lit(len(names))) + 1)
        built = F.concat(listed, F.when(attempt > 0, F.concat(F.lit("-"), _surname(script, stream))).otherwise(""),
                         F.lit("|" + gender))
        name = F.when((script == alphabet) & identity.endswith("|" + gender), built).otherwise(name)
    return name


def _characters_mapped(kind: Column, identity: Column, stream: Column) -> Column:
    """Digits become digits, letters letters (hexadecimal ones stay so); an email keeps its last label."""
    letters = F.when(identity.rlike("^[0-9a-f]+$"), F.lit(6)).otherwise(F.lit(26))
    ending = F.when(kind == "email", F.regexp_extract(identity, r"\.[^.]+$", 0)).otherwise(F.lit(""))
    return _let(F.struct(letters.alias("letters"), (F.length(identity) - F.length(ending)).alias("end")),
                lambda known: F.array_join(F.transform(
                    _characters(identity), lambda char, place: F.when(place >= known["end"], char).when(
                        char.rlike("[0-9]"), F.pmod(_byte(stream, place), F.lit(10)).cast("string")).when(
                        char.rlike(r"\p{L}"), F.substr(F.lit("abcdefghijklmnopqrstuvwxyz"), (F.pmod(
                            _byte(stream, place), known["letters"]) + 1).cast("int"), F.lit(1)))
                    .otherwise(char)), ""))


def _script(entity: Column) -> Column:
    return F.when(entity.rlike(r"\p{IsCyrillic}$"), "Cyrillic").when(
        entity.rlike(r"\p{IsGreek}$"), "Greek").otherwise("Latin")


def _worn(core: Column, entity: Column, kind: Column, core_of) -> Column:
    """A surrogate with the punctuation, letter case, title and given names of its mention."""
    marked = F.transform(_characters(entity), lambda char: F.struct(
        char.alias("char"), char.rlike("[0-9A-Za-z]").alias("slot")))
    laid = F.aggregate(marked, F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
                       lambda done, mark: F.struct(
                           F.concat(done["text"], F.when(mark["slot"], F.substr(core, done["at"], F.lit(1)))
                                    .otherwise(mark["char"])).alias("text"),
                           (done["at"] + mark["slot"].cast("int")).alias("at")),
                       lambda done: F.concat(done["text"], F.substr(core, done["at"], F.length(core))))
    words = _name_words(entity)
    given = F.transform(F.slice(words, F.lit(1), F.size(words) - 1), lambda word: F.array_join(F.transform(
        F.split(F.substring_index(core_of(_given(entity, word)), "|", 1), "-"), F.initcap), "-"))
    name = F.concat(F.regexp_extract(entity, TITLE, 0),
                    F.array_join(F.concat(given, F.array(F.initcap(core))), " "))
    spaced = F.when(kind.isin("card", "iban", "national_id", "phone"), laid).otherwise(core)
    upper = (F.upper(entity) == entity) & (F.lower(entity) != entity)
    return F.when(kind == "name", name).when(upper, F.upper(spaced)).otherwise(spaced)


def _renamed_words(entities: Column, surrogates: Column) -> Column:
    """The words of every person's name with those of its surrogate, titles left out."""
    words = F.zip_with(entities, surrogates, lambda entity, new: F.when(
        entity.rlike("^(?:" + PATTERNS["name"] + ")$"), F.zip_with(
            _name_words(entity), _name_words(new), lambda old, other: F.struct(old.alias("old"), other.alias("new")))))
    return F.array_distinct(F.flatten(F.filter(words, lambda pairs: pairs.isNotNull())))


def _mentions_renamed(part: Column, renamed: Column) -> Column:
    """Text between entities, with the surrogates of people whom it mentions without a title."""
    def new_word(word: Column) -> Column:
        known = F.filter(renamed, lambda pair: pair["old"] == word)
        return F.coalesce(F.get(known, F.lit(0))["new"], word)

    return F.when(F.size(renamed) == 0, part).otherwise(F.array_join(F.zip_with(
        F.split(part, CAPITALISED, -1), F.transform(F.regexp_extract_all(part, F.lit(CAPITALISED), F.lit(0)), new_word),
        lambda before, new: F.concat(before, F.coalesce(new, F.lit("")))), ""))


def _collisions(entities: DataFrame, key: str) -> DataFrame:
    """Identities whose first surrogate is taken, with the number of the attempt that is free.

    A surrogate is taken if another identity has it or if it is itself found in the corpus.
    Each attempt after the second has 10 times as many surrogates or more to choose from, so
    the rounds grow with the logarithm of the number of entities at most.
    """
    every = saved(entities.groupBy("kind", "identity").agg(F.min("script").alias("script")).withColumn(
        "attempt", F.lit(0)), "entities")
    while True:
        made = every.withColumn("core", _core(key, F.col("kind"), F.col("identity"), F.col("script"),
                                              F.col("attempt")))
        real = every.select("kind", F.col("identity").alias("core"), F.lit(True).alias("real"))
        taken = made.groupBy("kind", "core").agg(F.min("identity").alias("owner"), F.count("*").alias("n"))
        taken = saved(taken.join(real, ["kind", "core"], "left").where("n > 1 or real").select(
            "kind", "core", F.when(F.col("real"), None).otherwise(F.col("owner")).alias("owner"),
            F.lit(1).alias("taken")), "taken")
        if taken.isEmpty():
            return every.where("attempt > 0").select("kind", "identity", "attempt")
        moves = F.col("taken").isNotNull() & ~F.col("identity").eqNullSafe(F.col("owner"))
        every = saved(made.join(taken, ["kind", "core"], "left").select(
            "kind", "identity", "script", (F.col("attempt") + moves.cast("int")).alias("attempt")),
            "entities")


def replace_personal_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Put a surrogate in the place of every entity of PATTERNS, and add their number, n_entities.

    Where a document names a person with a title, capitalised words equal to a part of that
    name take the same surrogate in the rest of the document, without counting as entities.
    All other text and columns stay as they are; null texts stay null and have no entities. A
    column n_entities is replaced. ``key`` must stay secret: with it, surrogates can be
    recomputed from guessed originals.
    """
    documents = documents.drop("n_entities")
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    described = lambda entity: _let(_type_of(entity), lambda kind: F.struct(
        kind.alias("kind"), _identity(entity, kind).alias("identity"), _script(entity).alias("script")))
    mentions = documents.select("doc_id", F.explode(F.array_distinct(found)).alias("entity")).select(
        "doc_id", "entity", described(F.col("entity")).alias("about"))
    words = _name_words(F.col("entity"))
    given = F.when(F.col("about.kind") == "name", F.transform(
        F.slice(words, F.lit(1), F.size(words) - 1), lambda word: _given(F.col("entity"), word))).otherwise(
        F.array_remove(F.array("about"), F.col("about")))
    mentions = saved(mentions.select("doc_id", F.explode(F.concat(F.array("about"), given)).alias("about")).select(
        "doc_id", "about.*"), "mentions")
    again = saved(_collisions(mentions, key), "collisions")
    attempts = F.lit(None).cast("map<string,int>")
    if not again.isEmpty():
        changed = mentions.join(again, ["kind", "identity"]).groupBy(F.col("doc_id").alias("__doc")).agg(
            F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "identity"), "attempt")))
            .alias("__attempts"))
        documents = documents.join(saved(changed, "attempts"), F.col("doc_id").eqNullSafe(F.col("__doc")),
                                   "left")
        attempts = F.col("__attempts")

    def core_of(about: Column) -> Column:
        return _let(about, lambda known: _core(
            key, known["kind"], known["identity"], known["script"], F.coalesce(F.element_at(
                attempts, F.concat_ws("|", known["kind"], known["identity"])), F.lit(0))))

    def surrogate(entity: Column) -> Column:
        return _let(described(entity), lambda about: _let(
            core_of(about), lambda core: _worn(core, entity, about["kind"], core_of)))

    def put_together(entities: Column, new: Column) -> Column:
        return _let(_renamed_words(entities, new), lambda renamed: F.array_join(F.zip_with(
            F.split(text, ENTITY, -1), new, lambda before, after: F.concat(
                _mentions_renamed(before, renamed), F.coalesce(after, F.lit("")))), ""))

    rewritten = _let(found, lambda entities: F.struct(
        F.when(F.size(entities) > 0, _let(F.transform(entities, surrogate), lambda new: put_together(entities, new)))
        .otherwise(F.col(text)).alias("text"), F.greatest(F.size(entities), F.lit(0)).alias("n")))
    names = [name for name in documents.columns if name not in ("__doc", "__attempts")]
    return documents.withColumn("__new", rewritten).select(
        *(F.col("__new.text").alias(name) if name == text else name for name in names),
        F.col("__new.n").alias("n_entities"))
