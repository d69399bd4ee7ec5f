SELECT user_a, user_b, similarity FROM (${user_overlaps}) WHERE similarity >= 0.5
