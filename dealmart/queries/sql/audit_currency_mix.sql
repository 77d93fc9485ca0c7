SELECT currency, count(*) AS deals, count(amount_original) - count(amount_inr) AS unconvertible,
       count(*) FILTER (is_won = 1) AS deals_won,
       round(sum(amount_original::DECIMAL(38, 7)) FILTER (is_won = 1), 2)::DOUBLE AS won_raw,
       round(sum(rupees) FILTER (is_won = 1), 2)::DOUBLE AS won_inr,
       round(sum(rupees - amount_original::DECIMAL(38, 7)) FILTER (is_won = 1), 2)::DOUBLE
           AS gap_inr
FROM valued_deals
GROUP BY ALL
