SELECT list(parameter_code) AS codes FROM dim_parameter
