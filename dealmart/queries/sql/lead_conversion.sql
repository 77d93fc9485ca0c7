SELECT l.lead_source, count(*) AS leads, sum(is_converted)::BIGINT AS converted,
       sum(is_converted) / count(*) AS conversion_rate,
       coalesce(any_value(w.deals), 0) AS deals_won, any_value(w.revenue) AS revenue_inr
FROM typed_leads l
LEFT JOIN (
    SELECT lead_source, count(*) AS deals, round(sum(rupees), 2)::DOUBLE AS revenue
    FROM (
        SELECT DISTINCT l.lead_source, d.id, d.rupees
        FROM typed_leads l JOIN valued_deals d ON d.id = l.converted_deal_id
        WHERE is_converted = 1 AND is_won = 1
    )
    GROUP BY ALL
) w ON w.lead_source IS NOT DISTINCT FROM l.lead_source
GROUP BY l.lead_source
