-- Each favorite call once.
SELECT DISTINCT * FROM favorite_actions
