FROM (${user_overlaps}) WHERE similarity >= 0.75
