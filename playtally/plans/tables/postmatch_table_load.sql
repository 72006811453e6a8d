SELECT * FROM match_sides
