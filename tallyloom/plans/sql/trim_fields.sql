SELECT response_id, country, education FROM typed
