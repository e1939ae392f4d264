SELECT * FROM {{join_catalog}}
