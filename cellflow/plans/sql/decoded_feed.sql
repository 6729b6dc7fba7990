-- Decoded feed (DuckDB): one row per feed message, the twelve CDR fields read from its JSON body, raw body last.
-- Strings keep their text (numbers become their JSON text, other values are NULL); integers must be 32-bit JSON integers;
-- cost any JSON number; eventDate strict ISO-8601 text converted to UTC; non-objects give all NULL.
SELECT
    partition_id,
    sequence_number,
    timezone('UTC', enqueued_time) AS enqueued_time,
    CASE json_type(j, '$.towerId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.towerId') WHEN 'NULL' THEN NULL
        WHEN 'BOOLEAN' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL
        ELSE json_extract(j, '$.towerId')::VARCHAR END AS towerId,
    CASE WHEN json_type(j, '$.eventDate') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.eventDate'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
        THEN timezone('UTC', TRY_CAST(regexp_replace(
            CASE WHEN regexp_matches(json_extract_string(j, '$.eventDate'), '(Z|[+-][0-9]{2}:[0-9]{2})$')
                 THEN json_extract_string(j, '$.eventDate') ELSE json_extract_string(j, '$.eventDate') || 'Z' END,
            '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ))
    END AS eventDate,
    CASE json_type(j, '$.imei') WHEN 'VARCHAR' THEN json_extract_string(j, '$.imei') WHEN 'NULL' THEN NULL
        WHEN 'BOOLEAN' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL
        ELSE json_extract(j, '$.imei')::VARCHAR END AS imei,
    CASE json_type(j, '$.fromNumber') WHEN 'VARCHAR' THEN json_extract_string(j, '$.fromNumber') WHEN 'NULL' THEN NULL
        WHEN 'BOOLEAN' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL
        ELSE json_extract(j, '$.fromNumber')::VARCHAR END AS fromNumber,
    CASE json_type(j, '$.toNumber') WHEN 'VARCHAR' THEN json_extract_string(j, '$.toNumber') WHEN 'NULL' THEN NULL
        WHEN 'BOOLEAN' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL
        ELSE json_extract(j, '$.toNumber')::VARCHAR END AS toNumber,
    CASE json_type(j, '$.billingType') WHEN 'VARCHAR' THEN json_extract_string(j, '$.billingType') WHEN 'NULL' THEN NULL
        WHEN 'BOOLEAN' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL
        ELSE json_extract(j, '$.billingType')::VARCHAR END AS billingType,
    CASE WHEN json_type(j, '$.duration') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(j, '$.duration') AS INTEGER) END AS duration,
    CASE WHEN json_type(j, '$.bytes') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(j, '$.bytes') AS INTEGER) END AS bytes,
    CASE WHEN json_type(j, '$.protocol') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(j, '$.protocol') AS INTEGER) END AS protocol,
    CASE WHEN json_type(j, '$.port') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(j, '$.port') AS INTEGER) END AS port,
    CASE json_type(j, '$.uri') WHEN 'VARCHAR' THEN json_extract_string(j, '$.uri') WHEN 'NULL' THEN NULL
        WHEN 'BOOLEAN' THEN NULL WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL
        ELSE json_extract(j, '$.uri')::VARCHAR END AS uri,
    CASE WHEN json_type(j, '$.cost') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
        THEN TRY_CAST(json_extract_string(j, '$.cost') AS DOUBLE) END AS cost,
    body
FROM (
    SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
    FROM (SELECT *, try(decode(body)) AS t FROM cdr_feed)
)
