SELECT IATA_CODE, AIRLINE FROM airlines
