-- Replaces every name by one made from the key.
UPDATE customer SET c_name = 'customer-' || c_custkey;
