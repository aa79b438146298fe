-- Marks every name as test data.
UPDATE customer SET c_name = c_name || '-test';
