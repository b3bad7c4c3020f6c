SELECT * REPLACE (make_timestamp(epoch_us(uploaded_at)) AS uploaded_at) FROM lookup_files
