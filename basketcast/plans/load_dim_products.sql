with v as (select * from {{_valid_export}} x)
select product_id, arg_min(product_name, ord) filter (where product_name is not null) as product_name,
       arg_min(brand, ord) filter (where brand is not null) as brand,
       arg_min(category, ord) filter (where category is not null) as category,
       arg_min(subcategory, ord) filter (where subcategory is not null) as subcategory,
       -- half-up means in integer arithmetic (an average through a double can lose an exact half)
       cast(((2 * cast(sum(cast(price as decimal(12,2))) * 100 as hugeint) + count(price))
             // (2 * count(price)))::decimal(18,0) * 0.01 as decimal(12,2)) as base_price,
       cast(((2 * cast(sum(cast(product_rating as decimal(12,6))) * 1000000 as hugeint) + count(product_rating) * 100000)
             // (2 * count(product_rating) * 100000))::decimal(18,0) * 0.1 as decimal(3,1)) as product_rating,
       max(product_popularity) as product_popularity, true as is_active,
       product_id not in (select product_id from product_dim where product_id is not null) as inserted
from v group by product_id
