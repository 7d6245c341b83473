-- Customer ids mapped to more than one person.
SELECT customer_id, count(customer_unique_id) AS persons FROM person_map GROUP BY customer_id HAVING count(customer_unique_id) > 1
