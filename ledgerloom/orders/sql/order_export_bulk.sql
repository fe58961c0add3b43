SELECT * FROM
${exported_records}
