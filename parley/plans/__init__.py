"""Jobs over a folder of input tables: each public function takes (spark, root) and returns a DataFrame."""
