-- One day of the cart lake.
SELECT * FROM cart_lake_merge WHERE ds = '20250301'
