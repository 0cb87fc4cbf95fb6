SELECT response_id, salary FROM typed WHERE salary IS NOT NULL
