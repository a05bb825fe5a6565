"""Jobs and queries over named tables in a folder; every query is a
function of (spark, tables_dir) returning a DataFrame."""
