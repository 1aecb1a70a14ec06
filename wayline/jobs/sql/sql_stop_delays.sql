SELECT * FROM stop_delays
