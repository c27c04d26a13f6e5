SELECT * FROM $airline_dimension
