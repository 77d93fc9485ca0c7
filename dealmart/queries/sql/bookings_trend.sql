SELECT this.fiscal_year, this.deals_won,
       round(this.revenue_inr::DECIMAL(30, 2) * 0.0000001, 2)::DOUBLE AS revenue_cr,
       100 * (this.revenue_inr / nullif(earlier.revenue_inr, 0) - 1) AS growth_pct
FROM bookings_fiscal this
LEFT JOIN bookings_fiscal earlier ON earlier.fiscal_year[3:6]::INT + 1 = this.fiscal_year[3:6]::INT
