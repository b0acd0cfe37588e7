-- uses: load_loyalty_members
SELECT * EXCLUDE (file_path) FROM load_loyalty_members
