-- The input topic in upper case. DuckDB maps letter for letter, so letters that expand are spelled out first.
SELECT *,
    upper(replace(replace(key_text, 'ß', 'ss'), 'ﬁ', 'fi')) AS upper_key,
    upper(replace(replace(value_text, 'ß', 'ss'), 'ﬁ', 'fi')) AS upper_value
FROM decoded_messages
WHERE topic = 'input-topic'
