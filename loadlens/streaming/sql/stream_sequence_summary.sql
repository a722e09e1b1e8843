SELECT * FROM summarise_result_folders
