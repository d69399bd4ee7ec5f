SELECT compound_id, user_id, compound_name, compound_structure
FROM (${top_compound_compat}) FULL JOIN compounds USING (compound_id)
