SELECT * EXCLUDE (split, item_name, item_category_name) FROM features WHERE split = 'train'
