-- Leading or trailing Unicode white space.
'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'
