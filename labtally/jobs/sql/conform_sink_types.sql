SELECT * REPLACE (l_linenumber::VARCHAR AS l_linenumber) FROM lineitem
