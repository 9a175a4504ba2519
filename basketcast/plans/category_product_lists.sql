select category, list_sort(list(product_id)) as product_ids, cast(count(*) as integer) as n_products
from {{product_catalog}} c group by category
