"""Near duplicates, vector search and archives against brute force. All rows are made up."""

import base64
import gzip
import hashlib

import numpy as np
import pytest

from ticksmith.llm import near_dedup, top_k, warc
from ticksmith.llm.shared_store import new_folder


def _components(texts):
    sets = {}
    for name, text in texts:
        words = (text or "").lower().split()
        sets[name] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {name: name for name in sets}
    names = sorted(sets)
    for _ in names:
        before = dict(root)
        for a in names:
            for b in names:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                    root[a] = min(root[a], root[b])
        if root == before:
            return root, {name: len(found) for name, found in sets.items()}


def test_groups_equal_those_of_all_pairs(spark):
    random = np.random.default_rng(1)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one TWO"), (1005, "one")]
    for group in range(8):
        base = [f"w{x}" for x in random.integers(0, 5_000, 60)]
        for copy in range(12):
            words = list(base)
            for place in random.integers(0, 60, copy % 5):
                words[place] = f"v{random.integers(0, 9_999)}"
            rows.append((len(rows), " ".join(words)))
    roots, sizes = _components(rows)
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, root string")
    found = near_dedup.near_duplicates(table).collect()
    assert {row.doc_id: row.component_id for row in found} == roots
    assert {row.doc_id: row.n_shingles for row in found} == sizes
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_links_within_a_large_family_of_one_template(spark):
    """All texts are 0.70 alike, just below the threshold, and each has one partner at 0.79."""
    template = " ".join(f"t{k}" for k in range(88))
    rows = []
    for pair in range(10_500):
        shared = " ".join(f"p{pair}x{k}" for k in range(6))
        rows += [(2 * pair + side, " ".join([template, shared, *(f"s{2 * pair + side}x{k}" for k in range(12))]))
                 for side in (0, 1)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert [row for row in found if row.component_id != row.doc_id // 2 * 2] == []


def test_groups_that_fill_blocks_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(near_dedup, "TILE", 4)
    base = [f"w{k}" for k in range(60)]
    rows = [(100 * family + k, " ".join([*base, *(f"f{family}x{n}" for n in range(12)), f"own{family}x{k}"]))
            for family in range(3) for k in range(20)]
    rows += [(900 + k, " ".join([*base, *(f"alone{k}x{n}" for n in range(16))])) for k in range(9)]
    roots, _ = _components(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(table, near_dedup.Forest(reach=2)).collect()
    assert {row.doc_id: row.component_id for row in found} == roots


def test_neighbours_are_those_with_the_longest_common_prefix():
    """Against every pair of rows: who sees whom depends on common leading values alone."""
    draw = np.random.default_rng(5)
    forest = near_dedup.Forest(depth=2, neighbours=3)
    orders = np.repeat([0, 1], 60)
    signatures = draw.integers(0, 3, (120, near_dedup.SIGNATURE), dtype=np.uint32)
    signatures[10:20] = signatures[10]
    ranks = np.lexsort((*signatures.T[::-1], orders))
    signatures, orders = signatures[ranks], orders[ranks]

    def common(one, other):
        unlike = np.flatnonzero(signatures[one] != signatures[other])
        return 0 if orders[one] != orders[other] else int(unlike[0]) if len(unlike) else near_dedup.SIGNATURE

    expected = set()
    for row in range(120):
        for way in (-1, 1):
            near = [common(row, place) for place in range(row + way, 120 if way > 0 else -1, way)]
            least = near[forest.neighbours - 1] if len(near) >= forest.neighbours else 0
            seen = [step for step, length in enumerate(near, 1) if length >= max(least, forest.depth)]
            expected |= {tuple(sorted((row, row + way * step))) for step in seen}
    found = [pair for left, right in near_dedup.prefix_neighbours(signatures, orders, forest)
             for pair in zip(left.tolist(), right.tolist())]
    assert len(found) == len(set(found)) and set(found) == expected


def test_no_documents_and_documents_without_id(spark):
    kind = "doc_id long, text string"
    assert near_dedup.near_duplicates(spark.createDataFrame([], kind)).count() == 0
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, kind)).collect()
    assert len(found) == 4 and all(row.kept for row in found)


def test_nearest_vectors_equal_a_full_sort(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(0, 0.2, (700, 16)).astype("float32")
    vectors[100:400] = vectors[50]
    rows = [(k, [float(x) for x in vector]) for k, vector in enumerate(vectors)]
    rows += [(800, None), (850, [None] * 16), (900, [float("nan")] * 16), (950, [float("inf")] * 16)]
    table = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = np.floor(256 * vectors.astype("float64")).astype("int64")
    wanted = set()
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((np.arange(700), -scores)) if k != query][:5]
        wanted |= {(query, rank, int(k), int(scores[k])) for rank, k in enumerate(order, 1)}
    found = top_k.top_k(table.where("vec_id % 50 = 0"), table, 5).collect()
    assert len(found) == len(wanted) and {tuple(row) for row in found} == wanted


def test_repeated_blocks_of_queries_are_not_broadcast(spark):
    """However small the queries are, repeated for all candidates they must not pass through the driver."""
    blocks = top_k.saved(spark.createDataFrame([(0, [1, 2], b"")], "block int, ids array<long>, matrix binary"), "blocks")
    state = top_k.saved(spark.createDataFrame([(1, 0), (2, 0)], "query_id long, low long"), "bounds")
    plan = top_k._pairs(blocks, state, blocks, 8)._jdf.queryExecution().sparkPlan().toString()
    above = plan[:plan.index("Generate explode")]
    assert "SortMergeJoin [block" in above and "Broadcast" not in above


def test_search_with_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [-9, -9])], "vec_id long, vector array<long>")
    found = {tuple(row) for row in top_k.top_k(table.where("vec_id = 0"), table, 5).collect()}
    assert found == {(0, 1, 1, 3), (0, 2, 2, -27)}
    assert top_k.top_k(table.limit(0), table.limit(0), 5).count() == 0
    assert top_k.top_k(table.where("vec_id = 0"), table.where("vec_id = 0"), 5).count() == 0


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/1", "<p>same"), (2, "http://a/ 2\r\n", "<p>same"), (3, None, None), (4, "u", ""),
             (5, "u", "é" * 70_000), (6, "u", "<p>same"), (7, "u", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = {row.page_id: row for row in warc.archive_round_trip(spark, table).collect()}
    keepers = {1: 6, 2: 6, 3: 4}
    for page, _, html in pages:
        payload, row = (html or "").encode(), found[page]
        assert row.payload_bytes == len(payload) and row.refers_to == keepers.get(page)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.record_type == ("revisit" if page in keepers else "response")
        assert row.payload == (None if page in keepers else payload)
    assert len(found) == len(pages) and warc.archive_round_trip(spark, table.limit(0)).count() == 0


def test_small_payloads_stay_responses_and_index_offsets_open_members(spark):
    table = spark.createDataFrame([(1, "u", b"ab"), (2, "u", b"ab")], "page_id long, url string, payload binary")
    archives = warc.write_archives(table, new_folder(spark, "streams"), least_revisit_bytes=3)
    index = warc.normalise_archives(archives, new_folder(spark, "records"))
    assert {row.record_type for row in index.collect()} == {"response"}
    for row in index.collect():
        with open(row.path.removeprefix("file://").removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            assert gzip.decompress(file.read(row.length)).endswith(b"ab\r\n\r\n")


def test_repeated_vectors_count_once_and_long_ones_are_refused(spark):
    rows = [(k, [k, 1]) for k in range(8)]
    vectors = spark.createDataFrame(rows + rows[:3] + rows[:1], "vec_id long, vector array<long>")
    found = top_k.top_k(vectors.where("vec_id = 0"), vectors, 5).collect()
    assert [(row["rank"], row.vec_id, row.score) for row in sorted(found, key=lambda row: row["rank"])] == [
        (k, k, 1) for k in range(1, 6)]
    with pytest.raises(ValueError):
        top_k.top_k(vectors, spark.createDataFrame([(9, [1 << 31, 1])], vectors.schema), 5)
