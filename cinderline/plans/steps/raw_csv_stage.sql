-- A CSV stage changes no value, except that NaN is staged as null.
SELECT * FROM values_without_nan
