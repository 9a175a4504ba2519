select distinct campaign_name,
       coalesce(map {'Diwali Sale': 'EMAIL', 'Summer Bonanza': 'EMAIL', 'New Year Offer': 'EMAIL', 'Flash Sale Weekend': 'PUSH',
                     'Loyalty Rewards': 'EMAIL', 'Cart Abandon Reminder': 'WHATSAPP', 'New Arrivals Alert': 'PUSH',
                     'Republic Day Sale': 'EMAIL', 'Monsoon Mega Sale': 'EMAIL', 'Birthday Special': 'WHATSAPP'}[campaign_name],
                'EMAIL') as campaign_type,
       campaign_name not in (select campaign_name from campaign_dim where campaign_name is not null) as inserted
from {{_valid_export}} v where campaign_name is not null and campaign_name <> 'No Campaign'
