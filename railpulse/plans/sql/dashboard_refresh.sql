SELECT * FROM panel_items
