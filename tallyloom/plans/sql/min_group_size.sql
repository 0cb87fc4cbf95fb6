SELECT * FROM group_mean WHERE n >= 10
