WITH proposed AS (
    SELECT doc_id,
        regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS emails,
        regexp_extract_all(text, '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)') AS addresses,
        list_transform(regexp_extract_all(text, '[0-9]([\x20-]?[0-9])+'),
            lambda card: list_reverse(regexp_extract_all(card, '[0-9]'))::INTEGER[]) AS cards,
        regexp_extract_all(text, '\+[0-9][\x20().0-9-]+[0-9]') AS phones
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT doc_id, len(emails) AS n_email,
    len(list_filter(addresses, lambda address: list_max(string_split(address, '.')::DOUBLE[]) <= 255)) AS n_ip,
    len(list_filter(cards, lambda digits: len(digits) BETWEEN 14 AND 19 AND list_sum(list_transform(digits,
        lambda digit, i: CASE WHEN i % 2 = 1 THEN digit ELSE 2 * digit // 10 + 2 * digit % 10 END)) % 10 = 0)) AS n_card,
    len(list_filter(phones, lambda phone: len(regexp_extract_all(phone, '[0-9]')) BETWEEN 10 AND 15)) AS n_phone
FROM proposed
