"""Organisation-specific CRM configuration."""

# CRM modules to extract, named exactly as in the source system.
MODULES = (
    "Leads",
    "Contacts",
    "Accounts",
    "Deals",
    "DealHistory",
    "Tasks",
    "Calls",
    "Events",
    "Campaigns",
    "Notes",
    "Marketing_Expense",
)
ACTIVITY_MODULES = ("Tasks", "Calls", "Events")
MODULES_WITHOUT_RECYCLE_BIN = ("DealHistory",)

# Maximum number of module fields that the source API returns per request.
FIELDS_PER_REQUEST = 50

WON_STAGE = "Closed Won"
LOST_STAGE = "Closed Lost"

# Sort order of each stage in the sales funnel chart, keyed by raw CRM stage name.
STAGE_ORDER = {
    "Prospects": 10,
    "Need Analysis": 20,
    "Demo (Pipleline)": 30,
    "Trial": 40,
    "Proposal / Pricing Quote (Qualified)": 50,
    "Negotation / Contract Finalization (Commit)": 60,
    "Renewal": 70,
    "OnHold": 90,
    WON_STAGE: 100,
    LOST_STAGE: 110,
}
UNKNOWN_STAGE_ORDER = 999

# Report display names for stages that are misspelled or annotated in the CRM.
CLEAN_STAGE_NAMES = {
    "Need Analysis": "Needs Analysis",
    "Demo (Pipleline)": "Demo",
    "Proposal / Pricing Quote (Qualified)": "Proposal / Pricing Quote",
    "Negotation / Contract Finalization (Commit)": "Negotiation / Contract Finalization",
}

FISCAL_YEAR_FIRST_MONTH = 4

# Indian numbering units, in rupees.
LAKH = 100_000
CRORE = 10_000_000

# Reporting conventions shown on dashboards.
CONVENTIONS = {
    "currency": "INR",
    "amount_field": "amount_inr",
    "fiscal_year": "April-March",
}
