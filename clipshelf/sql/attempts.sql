-- Each publish attempt once.
SELECT DISTINCT * FROM publish_attempts
