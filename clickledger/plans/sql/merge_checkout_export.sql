-- uses: latest_conversions, load_checkout_export
WITH incoming AS (
    SELECT DISTINCT ON (id) id AS order_id, * EXCLUDE (id, row_id, user_id, account_size),
           user_id AS affiliate_user_id, status IS NOT DISTINCT FROM 'active' AS is_active_conversion
    FROM load_checkout_export
    ORDER BY id, created_at DESC NULLS LAST, row_id DESC),
contenders AS (
    SELECT *, false AS is_incoming FROM latest_conversions
    UNION ALL BY NAME
    SELECT *, true AS is_incoming FROM incoming)
SELECT * EXCLUDE (is_incoming),
       if(count(*) OVER (PARTITION BY order_id) = 1,
          if(is_incoming, 'inserted', 'untouched'), if(is_incoming, 'updated', 'stale')) AS outcome
FROM contenders
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY created_at DESC NULLS LAST, is_incoming DESC) = 1
