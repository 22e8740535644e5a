SELECT *, if(json_valid(body) AND ltrim(body, e' \t\r\n') LIKE '{%', body, NULL)::JSON AS payload
FROM tracking_log
