-- Each raw stage with its clean name and its place in the funnel.
SELECT * FROM (VALUES
    ('Prospects', 'Prospects', 10),
    ('Need Analysis', 'Needs Analysis', 20),
    ('Demo (Pipleline)', 'Demo', 30),
    ('Trial', 'Trial', 40),
    ('Proposal / Pricing Quote (Qualified)', 'Proposal / Pricing Quote', 50),
    ('Negotation / Contract Finalization (Commit)', 'Negotiation / Contract Finalization', 60),
    ('Renewal', 'Renewal', 70),
    ('OnHold', 'OnHold', 90),
    ('Closed Won', 'Closed Won', 100),
    ('Closed Lost', 'Closed Lost', 110)
) AS stages (raw, clean, place)
