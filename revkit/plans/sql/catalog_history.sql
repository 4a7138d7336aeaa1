WITH {history_cte}
SELECT asin, title, brand, main_cat, price, also_buy, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to
FROM history
