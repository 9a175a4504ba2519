with s as (select * from {{snapshot_features}} x), codes as (select * from {{label_encoding}} y)
select s.customer_id, cast(coalesce((select code from codes where column_name = 'gender' and value = s.gender), (select code from codes where column_name = 'gender' and value = 'Unknown'), 0) as integer) as gender_code, cast(coalesce((select code from codes where column_name = 'city' and value = s.city), (select code from codes where column_name = 'city' and value = 'Unknown'), 0) as integer) as city_code, cast(coalesce((select code from codes where column_name = 'state' and value = s.state), (select code from codes where column_name = 'state' and value = 'Unknown'), 0) as integer) as state_code, cast(coalesce((select code from codes where column_name = 'most_frequent_category_so_far' and value = s.most_frequent_category_so_far), (select code from codes where column_name = 'most_frequent_category_so_far' and value = 'Unknown'), 0) as integer) as most_frequent_category_so_far_code, cast(coalesce((select code from codes where column_name = 'most_frequent_brand_so_far' and value = s.most_frequent_brand_so_far), (select code from codes where column_name = 'most_frequent_brand_so_far' and value = 'Unknown'), 0) as integer) as most_frequent_brand_so_far_code, cast(coalesce((select code from codes where column_name = 'prev_category' and value = s.prev_category), (select code from codes where column_name = 'prev_category' and value = 'Unknown'), 0) as integer) as prev_category_code, cast(coalesce((select code from codes where column_name = 'prev_subcategory' and value = s.prev_subcategory), (select code from codes where column_name = 'prev_subcategory' and value = 'Unknown'), 0) as integer) as prev_subcategory_code, cast(coalesce((select code from codes where column_name = 'prev_brand' and value = s.prev_brand), (select code from codes where column_name = 'prev_brand' and value = 'Unknown'), 0) as integer) as prev_brand_code, cast(coalesce((select code from codes where column_name = 'device' and value = s.device), (select code from codes where column_name = 'device' and value = 'Unknown'), 0) as integer) as device_code, cast(coalesce((select code from codes where column_name = 'traffic_source' and value = s.traffic_source), (select code from codes where column_name = 'traffic_source' and value = 'Unknown'), 0) as integer) as traffic_source_code, cast(coalesce((select code from codes where column_name = 'search_keyword' and value = s.search_keyword), (select code from codes where column_name = 'search_keyword' and value = 'Unknown'), 0) as integer) as search_keyword_code from s
