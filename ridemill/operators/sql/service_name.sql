SELECT source_file, hvfhs_license_num, service_name FROM named
