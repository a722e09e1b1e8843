SELECT * FROM window_increase
