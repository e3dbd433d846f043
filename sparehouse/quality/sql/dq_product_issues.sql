SELECT * FROM category_issues UNION ALL SELECT * FROM model_issues
