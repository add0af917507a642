SELECT avg(error * error) AS mse FROM last_value_errors
