select * from {{purchase_history}} h
where customer_id in (select unnest(customer_ids) from segment_log)
