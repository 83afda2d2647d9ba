-- Clean call and put with a mid at the same snapshot, expiry and strike.
WITH c AS {{clean_quotes_with_spot}}
SELECT k.underlying, k.date, k.expiry, k.strike, k.mid AS call_mid, p.mid AS put_mid, k.spot
FROM c k JOIN c p ON k.underlying = p.underlying AND k.date = p.date AND k.expiry = p.expiry
                 AND k.strike = p.strike
WHERE k.cp = 'C' AND p.cp = 'P' AND k.mid IS NOT NULL AND p.mid IS NOT NULL
