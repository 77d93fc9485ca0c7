SELECT id, deal_id,
       CASE WHEN deal_id IS NULL THEN 'no_reference'
            WHEN deal_id IN (SELECT id FROM crm_records WHERE module = 'Deals') THEN 'deleted'
            ELSE 'absent'
       END AS reason
FROM typed_deal_history h
WHERE NOT EXISTS (SELECT 1 FROM typed_deals d WHERE d.id = h.deal_id)
