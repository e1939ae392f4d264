WITH results AS {{join_catalog}} SELECT * FROM {{displayed results}}
