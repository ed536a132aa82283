-- The Unicode white-space characters, for trim().
SELECT string_agg(chr(code::INT), '')
FROM range(9, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INT), '[\x09-\x0d\x85\pZ]')
