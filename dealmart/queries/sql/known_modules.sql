SELECT unnest([
    'Leads', 'Contacts', 'Accounts', 'Deals', 'DealHistory', 'Tasks', 'Calls', 'Events',
    'Campaigns', 'Notes', 'Marketing_Expense'
]) AS module
