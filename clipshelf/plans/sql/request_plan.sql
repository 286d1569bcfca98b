SELECT * FROM planned_pages
