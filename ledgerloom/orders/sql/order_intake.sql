SELECT * FROM ${acknowledgements}
