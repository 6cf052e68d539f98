SELECT * FROM layered_alerts
