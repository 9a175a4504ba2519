with i as (select * from {{impute_features}} x),
v as (select distinct 'gender' as column_name, gender as value from i
union all select distinct 'city' as column_name, city as value from i
union all select distinct 'state' as column_name, state as value from i
union all select distinct 'most_frequent_category_so_far' as column_name, most_frequent_category_so_far as value from i
union all select distinct 'most_frequent_brand_so_far' as column_name, most_frequent_brand_so_far as value from i
union all select distinct 'prev_category' as column_name, prev_category as value from i
union all select distinct 'prev_subcategory' as column_name, prev_subcategory as value from i
union all select distinct 'prev_brand' as column_name, prev_brand as value from i
union all select distinct 'device' as column_name, device as value from i
union all select distinct 'traffic_source' as column_name, traffic_source as value from i
union all select distinct 'search_keyword' as column_name, search_keyword as value from i
union all select distinct 'next_category' as column_name, next_category as value from i)
select column_name, value, cast(row_number() over (partition by column_name order by value collate "binary") - 1 as integer) as code
from v where value is not null
