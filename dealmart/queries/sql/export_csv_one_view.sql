-- The deals view, in which empty text has become null.
SELECT * REPLACE (
    nullif(id, '') AS id,
    nullif(deal_name, '') AS deal_name,
    nullif(stage, '') AS stage,
    nullif(stage_raw, '') AS stage_raw,
    nullif(pipeline, '') AS pipeline,
    nullif(owner_name, '') AS owner_name,
    nullif(owner_id, '') AS owner_id,
    nullif(account_name, '') AS account_name,
    nullif(account_id, '') AS account_id,
    nullif(contact_name, '') AS contact_name,
    nullif(currency, '') AS currency,
    nullif(fiscal_year_field, '') AS fiscal_year_field,
    nullif(lead_source, '') AS lead_source,
    nullif(opportunity_type, '') AS opportunity_type,
    nullif(trial_status, '') AS trial_status,
    nullif(hold_reason, '') AS hold_reason,
    nullif(lost_reason_misused, '') AS lost_reason_misused,
    nullif(next_step, '') AS next_step,
    nullif(modified_time, '') AS modified_time,
    nullif(extracted_at, '') AS extracted_at
)
FROM typed_deals
