-- uses: property_catalogue
WITH counted AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(linked_at)))::DATE AS month, id_props, count(*) AS freq
    FROM deal_properties SEMI JOIN property_catalogue USING (id_props)
    WHERE received_at <= linked_at + INTERVAL 720 HOUR
    GROUP BY ALL
)
SELECT month, id_props, row_number() OVER (PARTITION BY month ORDER BY freq DESC, id_props)::INT AS rank, freq
FROM counted
QUALIFY rank <= 2
