-- One row per frame with its outcome and, if it is processed, its event. A JSON object is read as
-- a list of members, so that the last of a repeated name counts.
WITH documents AS (
    SELECT seq, received_at, CASE WHEN json_valid(frame) THEN frame::JSON END AS root
    FROM feed_frames
), top AS (
    SELECT *,
           list_reverse(root -> '$.*')[list_position(list_reverse(json_keys(root)), 'data')] AS data,
           list_reverse(root -> '$.*')[list_position(list_reverse(json_keys(root)), 'action')] AS act
    FROM documents
), parts AS (
    SELECT *, [
        list_reverse(data -> '$.*')[list_position(list_reverse(json_keys(data)), name)]
        FOR name IN ['properties', 'geometry']
    ] AS part, part[1] AS properties, coalesce(part[2], '{}') AS geometry
    FROM top
), members AS (
    SELECT *, [
        list_reverse(properties -> '$.*')[list_position(list_reverse(json_keys(properties)), name)]
        FOR name IN ['mag', 'time', 'lastupdate', 'unid', 'source_id', 'source_catalog',
                     'flynn_region', 'evtype', 'auth', 'magtype']
    ] AS sent, coalesce(
        list_reverse(geometry -> '$.*')[
            list_position(list_reverse(json_keys(geometry)), 'coordinates')
        ], '[]'
    ) AS point
    FROM parts
), filled AS (
    SELECT *,
           [coalesce(v, '"N/A"') FOR v IN sent[4:]] || [coalesce(act, '"unknown"')] AS texts,
           [coalesce(v, '0') FOR v IN [point -> 0, point -> 1, point -> 2, sent[1]]] AS numbers,
           [coalesce(v, 'null') FOR v IN sent[2:3]] AS times
    FROM members
), typed AS (
    SELECT *, [(v ->> '$') FOR v IN texts] AS t, [TRY_CAST(v ->> '$' AS DOUBLE) FOR v IN numbers] AS n,
           t[8] IS NOT DISTINCT FROM 'delete' AS is_delete, [
        CASE
            WHEN json_type(v) = 'BOOLEAN' THEN epoch_ms((v::BOOLEAN)::BIGINT)
            WHEN json_type(v) != 'VARCHAR'
                THEN TRY(make_timestamp(round((v ->> '$')::DECIMAL(30, 9) * 1000)::BIGINT))
            WHEN (v ->> '$') >= '0001' AND regexp_full_match(v ->> '$', '\d{4}-\d\d-\d\d'
                || '([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?)?')
                THEN TRY(timezone('UTC', regexp_replace(regexp_replace(regexp_replace(
                    v ->> '$', '^(.{10})$', '\1T00:00'), '^(.{16})([Z+-]|$)', '\1:00\2'),
                    '^(.{19}[.0-9]*)$', '\1Z')::TIMESTAMPTZ))
        END FOR v IN times
    ] AS moments
    FROM filled
), judged AS (
    SELECT *, CASE
        WHEN json_type(root) IS DISTINCT FROM 'OBJECT' OR json_type(data) != 'OBJECT' THEN 'failed'
        WHEN properties IS NULL OR properties::VARCHAR IN ('null', 'false', '""', '[]', '{}')
            OR TRY_CAST(properties::VARCHAR AS DOUBLE) = 0 THEN 'ignored'
        WHEN json_type(properties) != 'OBJECT' OR json_type(geometry) != 'OBJECT'
            OR json_type(point) != 'ARRAY'
            OR json_type(numbers[3]) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR list_bool_or([
                json_type(times[i]) NOT IN ('NULL', 'ARRAY', 'OBJECT')
                AND (year(moments[i]) BETWEEN 1 AND 9999) IS NOT TRUE FOR i IN [1, 2]
            ])
            OR json_type(texts[1]) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN 'failed'
        WHEN is_delete THEN 'processed'
        WHEN t[1] IS NULL
            OR list_bool_or([json_type(v) IN ('BOOLEAN', 'ARRAY', 'OBJECT') FOR v IN texts])
            OR list_bool_or([
                NOT regexp_full_match(v ->> '$', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                FOR v IN numbers
            ]) THEN 'failed'
        ELSE 'processed'
    END AS outcome
    FROM typed
)
SELECT seq, outcome, is_delete, CASE WHEN outcome = 'processed' THEN t[1] END AS unid,
       t[2] AS source_id, t[3] AS source_catalog, moments[2] AS lastupdate, moments[1] AS "time",
       t[4] AS flynn_region, n[2] AS lat, n[1] AS lon, abs(n[3]) AS depth, t[5] AS evtype,
       t[6] AS auth, n[4] AS mag, t[7] AS magtype, t[8] AS action, received_at
FROM judged
