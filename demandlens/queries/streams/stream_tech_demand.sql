SELECT * FROM loaded_demand
