"""Table operators: typed entities, joins, changelogs, dimension state and watermarks."""
