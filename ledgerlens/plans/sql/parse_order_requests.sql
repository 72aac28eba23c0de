-- Every request typed into the eight request fields, or rejected with the first reason.
WITH j AS (
  SELECT request_id, received_at, source, body,
         CASE WHEN body IS NULL THEN 'null'
              WHEN NOT coalesce(json_valid(body), false) THEN 'bad'
              WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'bad' ELSE 'ok' END AS state
  FROM order_requests),
o AS (SELECT *, CASE WHEN state = 'ok' THEN CAST(body AS JSON) END AS b FROM j),
k AS (
  SELECT *,
    json_type(b, '$.order_id') AS t_oid, json_type(b, '$.vendor') AS t_ven, json_type(b, '$.department') AS t_dep,
    json_type(b, '$.category') AS t_cat, json_type(b, '$.amount') AS t_amt,
    json_type(b, '$.approval_lag_hours') AS t_lag, json_type(b, '$.approved_on_weekend') AS t_wk,
    json_type(b, '$.vendor_frequency') AS t_vf
  FROM o),
v AS (
  SELECT *,
    CASE WHEN t_oid = 'VARCHAR' THEN json_extract_string(b, '$.order_id') END AS p_oid,
    CASE WHEN t_ven = 'VARCHAR' THEN json_extract_string(b, '$.vendor') END AS p_ven,
    CASE WHEN t_dep = 'VARCHAR' THEN json_extract_string(b, '$.department') END AS p_dep,
    CASE WHEN t_cat = 'VARCHAR' THEN json_extract_string(b, '$.category') END AS p_cat,
    CASE WHEN t_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(b, '$.amount') AS DOUBLE)
         WHEN t_amt = 'VARCHAR' AND regexp_full_match(json_extract_string(b, '$.amount'), '-?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(json_extract_string(b, '$.amount') AS DOUBLE) END AS p_amt,
    CASE WHEN t_lag IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(b, '$.approval_lag_hours') AS INTEGER)
         WHEN t_lag = 'DOUBLE' AND CAST(json_extract_string(b, '$.approval_lag_hours') AS DOUBLE)
                                   = floor(CAST(json_extract_string(b, '$.approval_lag_hours') AS DOUBLE))
           THEN TRY_CAST(CAST(json_extract_string(b, '$.approval_lag_hours') AS DOUBLE) AS INTEGER)
         WHEN t_lag = 'VARCHAR' AND regexp_full_match(json_extract_string(b, '$.approval_lag_hours'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(b, '$.approval_lag_hours') AS INTEGER) END AS p_lag,
    CASE WHEN t_wk IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(b, '$.approved_on_weekend') AS INTEGER)
         WHEN t_wk = 'DOUBLE' AND CAST(json_extract_string(b, '$.approved_on_weekend') AS DOUBLE)
                                  = floor(CAST(json_extract_string(b, '$.approved_on_weekend') AS DOUBLE))
           THEN TRY_CAST(CAST(json_extract_string(b, '$.approved_on_weekend') AS DOUBLE) AS INTEGER)
         WHEN t_wk = 'VARCHAR' AND regexp_full_match(json_extract_string(b, '$.approved_on_weekend'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(b, '$.approved_on_weekend') AS INTEGER) END AS p_wk,
    CASE WHEN t_vf IS NULL OR t_vf = 'NULL' THEN CAST(10 AS BIGINT)
         WHEN t_vf IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(b, '$.vendor_frequency') AS BIGINT)
         WHEN t_vf = 'DOUBLE' AND CAST(json_extract_string(b, '$.vendor_frequency') AS DOUBLE)
                                  = floor(CAST(json_extract_string(b, '$.vendor_frequency') AS DOUBLE))
           THEN TRY_CAST(CAST(json_extract_string(b, '$.vendor_frequency') AS DOUBLE) AS BIGINT)
         WHEN t_vf = 'VARCHAR' AND regexp_full_match(json_extract_string(b, '$.vendor_frequency'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(b, '$.vendor_frequency') AS BIGINT) END AS p_vf,
    NOT (t_vf IS NULL OR t_vf = 'NULL') AS vf_given
  FROM k),
parsed AS (
  SELECT *,
    CASE WHEN state = 'null' THEN 'null body' WHEN state = 'bad' THEN 'malformed json'
         WHEN t_oid IS NULL OR t_ven IS NULL OR t_dep IS NULL OR t_cat IS NULL OR t_amt IS NULL
              OR t_lag IS NULL OR t_wk IS NULL THEN 'missing field'
         WHEN p_oid IS NULL OR p_ven IS NULL OR p_dep IS NULL OR p_cat IS NULL OR p_amt IS NULL
              OR p_lag IS NULL OR p_wk IS NULL OR p_vf IS NULL THEN 'bad type' END AS reject_reason
  FROM v)
SELECT request_id, received_at,
       CASE WHEN reject_reason IS NULL THEN p_oid END AS order_id,
       CASE WHEN reject_reason IS NULL THEN p_ven END AS vendor,
       CASE WHEN reject_reason IS NULL THEN p_dep END AS department,
       CASE WHEN reject_reason IS NULL THEN p_cat END AS category,
       CASE WHEN reject_reason IS NULL THEN p_amt END AS amount,
       CASE WHEN reject_reason IS NULL THEN p_lag END AS approval_lag_hours,
       CASE WHEN reject_reason IS NULL THEN p_wk END AS approved_on_weekend,
       CASE WHEN reject_reason IS NULL THEN p_vf END AS vendor_frequency,
       reject_reason
FROM parsed
