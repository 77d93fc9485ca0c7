"""Typed view definitions. Consumers query these views instead of the raw payloads.

Missing or unparseable fields are null, text is preserved as is, and dates are in UTC.
"""

from pyspark.sql import DataFrame

from dealmart.config import ACTIVITY_MODULES
from dealmart.functions import calendar, deals
from dealmart.operators.payloads import (
    TypedView,
    date,
    derived,
    first_of,
    flag,
    timestamp,
    number,
    project,
    source_column,
    text,
)

_STAGE = text("Stage")
_CLOSING_DATE = date("Closing_Date")
_VALUE = derived(deals.home_value, number("Amount"), number("Exchange_Rate"))

# Created_Time is intentionally omitted: for most deals it holds a migration date.
DEALS = TypedView(
    "Deals",
    id=source_column("id"),
    deal_name=text("Deal_Name"),
    stage=derived(deals.clean_stage, _STAGE),
    stage_raw=_STAGE,
    stage_order=derived(deals.stage_order, _STAGE),
    is_won=derived(deals.is_won, _STAGE),
    is_lost=derived(deals.is_lost, _STAGE),
    is_open=derived(deals.is_open, _STAGE),
    pipeline=text("Pipeline"),
    owner_name=text("Owner.name"),
    owner_id=text("Owner.id"),
    account_name=text("Account_Name.name"),
    account_id=text("Account_Name.id"),
    contact_name=text("Contact_Name.name"),
    currency=text("Currency"),
    amount_original=number("Amount"),
    exchange_rate=number("Exchange_Rate"),
    amount_inr=_VALUE,
    probability=number("Probability"),
    closing_date=_CLOSING_DATE,
    closing_month=derived(calendar.month_label, _CLOSING_DATE),
    fiscal_year=derived(calendar.fiscal_year, _CLOSING_DATE),
    fiscal_year_field=text("Financial_Year"),
    lead_source=text("Lead_Source"),
    opportunity_type=text("Opportunity_Type"),
    trial_status=text("Trial_Status"),
    trial_end_date=date("Trial_End_Date"),
    subscription_start_date=date("Subscription_Start_Date"),
    subscription_end_date=date("Subscription_End_Date"),
    proposal_sent_date=date("Proposal_Sent_Date"),
    expected_closure_date=date("Expected_Closure_Date"),
    sales_cycle_days=number("Sales_Cycle_Duration"),
    overall_sales_days=number("Overall_Sales_Duration"),
    hold_reason=text("Hold_Reason"),
    lost_reason_misused=text("Lost_Reason"),
    next_step=text("Next_Step"),
    last_activity_time=timestamp("Last_Activity_Time"),
    modified_time=source_column("modified_time"),
    extracted_at=source_column("extracted_at"),
)

# In this view, fiscal_year is derived from the modification time rather than the closing date.
DEAL_HISTORY = TypedView(
    "DealHistory",
    id=source_column("id"),
    deal_id=text("Potential_Name.id"),
    deal_name=text("Potential_Name.name"),
    stage_raw=_STAGE,
    stage_duration_days=number("Stage_Duration_Calendar_Days"),
    amount_original=number("Amount"),
    exchange_rate=number("Exchange_Rate"),
    amount_inr=_VALUE,
    probability=number("Probability"),
    closing_date=_CLOSING_DATE,
    moved_to=text("Moved_To__s"),
    changed_by=text("Modified_By.name"),
    changed_at=timestamp("Modified_Time"),
    fiscal_year=derived(calendar.fiscal_year, date("Modified_Time")),
)

LEADS = TypedView(
    "Leads",
    id=source_column("id"),
    full_name=text("Full_Name"),
    company=text("Company"),
    email=text("Email"),
    lead_status=text("Lead_Status"),
    lead_source=text("Lead_Source"),
    industry=text("Industry"),
    city=text("City"),
    country=text("Country"),
    owner_name=text("Owner.name"),
    owner_id=text("Owner.id"),
    is_converted=derived("IF({}, 1, 0)".format, flag("Converted__s")),
    converted_date=date("Converted_Date_Time"),
    converted_deal_id=text("Converted_Deal.id"),
    converted_account_id=text("Converted_Account.id"),
    converted_contact_id=text("Converted_Contact.id"),
    created_time=timestamp("Created_Time"),
    created_month=derived(calendar.month_label, date("Created_Time")),
    modified_time=source_column("modified_time"),
    extracted_at=source_column("extracted_at"),
)

ACCOUNTS = TypedView(
    "Accounts",
    id=source_column("id"),
    account_name=text("Account_Name"),
    industry=text("Industry"),
    account_type=text("Account_Type"),
    billing_city=text("Billing_City"),
    billing_country=text("Billing_Country"),
    website=text("Website"),
    owner_name=text("Owner.name"),
    owner_id=text("Owner.id"),
    created_time=timestamp("Created_Time"),
    modified_time=source_column("modified_time"),
    extracted_at=source_column("extracted_at"),
)

CONTACTS = TypedView(
    "Contacts",
    id=source_column("id"),
    full_name=text("Full_Name"),
    email=text("Email"),
    title=text("Title"),
    department=text("Department"),
    account_name=text("Account_Name.name"),
    account_id=text("Account_Name.id"),
    lead_source=text("Lead_Source"),
    owner_name=text("Owner.name"),
    created_time=timestamp("Created_Time"),
    modified_time=source_column("modified_time"),
    extracted_at=source_column("extracted_at"),
)

ACTIVITIES = TypedView(
    *ACTIVITY_MODULES,
    activity_type=source_column("module"),
    id=source_column("id"),
    subject=first_of(text("Subject"), text("Event_Title")),
    status=text("Status"),
    owner_name=text("Owner.name"),
    related_contact=text("Who_Id.name"),
    related_record=text("What_Id.name"),
    activity_date=first_of(
        date("Due_Date"), date("Call_Start_Time"), date("Start_DateTime")
    ),
    call_duration=text("Call_Duration"),
    created_time=timestamp("Created_Time"),
    modified_time=source_column("modified_time"),
)

CAMPAIGNS = TypedView(
    "Campaigns",
    id=source_column("id"),
    campaign_name=text("Campaign_Name"),
    campaign_type=text("Type"),
    status=text("Status"),
    expected_revenue=number("Expected_Revenue"),
    budgeted_cost=number("Budgeted_Cost"),
    actual_cost=number("Actual_Cost"),
    start_date=date("Start_Date"),
    end_date=date("End_Date"),
    owner_name=text("Owner.name"),
    modified_time=source_column("modified_time"),
)

# Keep the raw payload because some fields of this custom module are not mapped yet.
MARKETING_EXPENSE = TypedView(
    "Marketing_Expense",
    id=source_column("id"),
    name=text("Name"),
    owner_name=text("Owner.name"),
    raw_payload=source_column("payload"),
    modified_time=source_column("modified_time"),
)

RECORD_VIEWS = {
    "v_deals": DEALS,
    "v_deal_history": DEAL_HISTORY,
    "v_leads": LEADS,
    "v_accounts": ACCOUNTS,
    "v_contacts": CONTACTS,
    "v_activities": ACTIVITIES,
    "v_campaigns": CAMPAIGNS,
    "v_marketing_expense": MARKETING_EXPENSE,
}

_USER_COLUMNS = {
    "id": source_column("id"),
    "full_name": text("full_name"),
    "email": text("email"),
    "role": text("role.name"),
    "profile": text("profile.name"),
    "status": text("status"),
}


def users(stored_users: DataFrame) -> DataFrame:
    """Return all users regardless of status, since old deals still reference former users."""
    return project(stored_users, _USER_COLUMNS)


def snapshots(stored_snapshots: DataFrame) -> DataFrame:
    """Return the consumer-facing view of the daily open deal snapshots."""
    return stored_snapshots.drop("deal_name")
