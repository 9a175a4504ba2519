select next_category, count(*) as n, count(*) * 1.0 / sum(count(*)) over () as share
from {{next_targets}} t group by next_category
