SELECT * FROM star_rows WHERE is_net_revenue
