select customer_id,
       case when ('0x' || substr(md5('42:' || customer_id), 1, 8))::ubigint % 100 < 20 then 'test' else 'train' end as side,
       count(*) as n_rows
from {{pit_features}} f group by customer_id
