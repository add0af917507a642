SELECT *, 35::BIGINT AS date_block_num, 2015::BIGINT AS date_year, 11::BIGINT AS date_month FROM forecast_grid
