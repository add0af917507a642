SELECT sqrt(avg(error * error)) AS rmse FROM last_value_errors
